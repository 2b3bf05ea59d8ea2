-- The cleaned rows that break no rule, with their time of arrival.
SELECT * FROM ${cleaned_rows} WHERE COLUMNS(*) IS NOT NULL
