-- Every payments row of the newest staged day.
SELECT * FROM payments WHERE batch_date = (SELECT max(batch_date) FROM payments)
