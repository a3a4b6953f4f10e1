-- Payments whose app id is a merchant app.
SELECT * FROM payments WHERE appId IN (SELECT appId FROM merchant_apps)
