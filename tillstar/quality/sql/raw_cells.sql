-- The feed with every cell as the text that was sent.
SELECT
    * REPLACE (order_id::VARCHAR AS order_id, order_date.cell AS order_date, order_time.cell AS order_time),
    sheet_rows.order_date.kind AS date_kind,
    sheet_rows.order_time.kind AS time_kind
FROM sheet_rows
