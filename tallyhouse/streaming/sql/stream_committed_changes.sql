WITH committed AS (
    SELECT txn_id, min(seq) AS commit_seq FROM change_log WHERE op IN ('commit', 'rollback')
    GROUP BY ALL HAVING arg_min(op, seq) = 'commit'
),
statements AS (SELECT DISTINCT * FROM change_log JOIN committed USING (txn_id) WHERE seq < commit_seq),
undos AS (
    SELECT undo.txn_id, undo.seq, max(mark.seq) AS back_to
    FROM statements undo
    LEFT JOIN statements mark ON mark.txn_id = undo.txn_id AND mark.savepoint_name = undo.savepoint_name
        AND mark.op = 'savepoint' AND mark.seq < undo.seq
    WHERE undo.op = 'rollback_to' GROUP BY ALL
)
SELECT seq, txn_id, op, account_id, amount, commit_seq
FROM statements own
WHERE op IN ('insert', 'set', 'add', 'delete') AND NOT EXISTS (
    FROM undos WHERE undos.txn_id = own.txn_id AND (back_to IS NULL OR own.seq BETWEEN back_to AND undos.seq)
)
