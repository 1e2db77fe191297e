-- What the recipient finds in an undamaged delivery.
SELECT enc_name, users + 1 AS manifest_count, records + 1 AS line_count, users AS distinct_users,
    if(records = users, 'match', 'repeated_users') AS status
FROM file_counts
