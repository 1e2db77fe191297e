-- The day's distinct keys in equal runs of about 20, each run with a name of its own.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY foreign_key, profile_id) AS row_no, count(*) OVER () AS n,
        greatest(1, floor(count(*) OVER () / 20 + 0.5)::BIGINT) AS k
    FROM (SELECT DISTINCT * FROM changed_keys)
), sharded AS (
    SELECT *, least((row_no - 1) // (n // k) + 1, k) AS shard_no FROM numbered
), stems AS (
    SELECT shard_no,
        'EXTRACT_' || strftime(epoch_ms(min(update_id)), '%Y%m%d000000_')
            || strftime(epoch_ms(max(update_id)), '%Y%m%d%H%M%S') AS stem
    FROM sharded
    GROUP BY shard_no
), named AS (
    SELECT shard_no,
        stem || if(shard_no = min(shard_no) OVER (PARTITION BY stem), '', '-' || shard_no)
            || '.csv' AS file_name
    FROM stems
)
SELECT foreign_key, profile_id, row_no, shard_no, file_name FROM sharded JOIN named USING (shard_no)
