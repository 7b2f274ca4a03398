WITH ends AS (SELECT txn_id, min(seq) AS ended FROM change_log WHERE op IN ('commit', 'rollback') GROUP BY ALL),
writers AS (
    SELECT account_id, txn_id, ended, min(seq) AS started
    FROM change_log LEFT JOIN ends USING (txn_id)
    WHERE op IN ('insert', 'set', 'add', 'delete') AND account_id IS NOT NULL AND (seq < ended OR ended IS NULL)
    GROUP BY ALL
),
met AS (
    SELECT own.account_id, own.started, own.ended, count(other.txn_id) AS others
    FROM writers AS own LEFT JOIN writers AS other
        ON own.account_id = other.account_id AND other.started < own.started
        AND coalesce(other.ended, 9223372036854775807) > own.started
    GROUP BY ALL
)
SELECT account_id, count(*) AS writer_count, count(*) FILTER (others > 0) AS contended_count,
    count(*) FILTER (ended IS NULL) AS unfinished_count, max(others) + 1 AS peak_writers,
    min(started) FILTER (others > 0) AS first_conflict_seq
FROM met GROUP BY account_id HAVING contended_count > 0
