-- Latest received version of every staged order with its number of distinct versions.
WITH d AS (SELECT DISTINCT * FROM staged_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, order_status DESC NULLS LAST,
                                   order_date DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY order_id) AS versions FROM d)
SELECT order_id, order_status, order_date, load_date, versions::BIGINT AS versions FROM r WHERE rn = 1
