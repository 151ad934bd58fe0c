SELECT d.user_id, d.event,
       CAST(count(f.seq) AS BIGINT) AS deduped_records,
       CAST(count(*) AS BIGINT) AS raw_records,
       sum(d.amount_value) AS raw_amount
FROM derived d LEFT JOIN (SELECT seq FROM first_copies) f ON d.seq = f.seq
GROUP BY d.user_id, d.event
