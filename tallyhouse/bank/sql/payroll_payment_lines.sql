WITH batches AS (
    SELECT DISTINCT seq, try_cast(payments AS json) -> '$[*]' AS listed
    FROM payment_requests WHERE kind = 'salary_batch'
),
lines AS (SELECT seq, generate_subscripts(listed, 1)::int AS line_no, unnest(listed) AS element FROM batches),
fields AS (
    SELECT seq, line_no, element ->> '$.iin' AS iin, element ->> '$.amount' AS given,
        element ->> '$.description' AS note, json_type(element -> '$.amount') = 'VARCHAR' AS is_quoted
    FROM lines
),
payees AS (
    SELECT iin, min(account_id) AS payee_account_id
    FROM bank_customers JOIN bank_accounts USING (customer_id) WHERE is_active GROUP BY ALL
)
SELECT seq, line_no, iin,
    if(NOT is_quoted OR given ~ '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)', try_cast(given AS decimal(18, 2)), NULL)
        AS amount,
    if(lower(note[:6]) = 'salary', note, 'salary ' || coalesce(note, 'payment')) AS description,
    payee_account_id
FROM fields LEFT JOIN payees USING (iin)
