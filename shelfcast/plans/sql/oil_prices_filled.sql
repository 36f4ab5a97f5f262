WITH quotes AS (SELECT * FROM oil_prices WHERE NOT isnan(dcoilwtico))
SELECT
    days.date,
    coalesce(earlier.dcoilwtico, later.dcoilwtico) AS dcoilwtico,
    coalesce(earlier.date, later.date) AS price_date
FROM oil_prices AS days
ASOF LEFT JOIN quotes AS earlier ON days.date >= earlier.date
ASOF LEFT JOIN quotes AS later ON days.date <= later.date
