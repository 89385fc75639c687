WITH baskets AS (
  SELECT DISTINCT cookie, date, keyword FROM search_rows WHERE cookie IS NOT NULL AND keyword IS NOT NULL AND keyword <> ''
), n AS (SELECT keyword, count(*) AS n FROM baskets GROUP BY keyword
), pairs AS (
  SELECT a.keyword, b.keyword AS related, count(*) AS together FROM baskets a
  JOIN baskets b ON a.cookie = b.cookie AND a.date = b.date AND a.keyword <> b.keyword GROUP BY ALL HAVING count(*) > 2
)
SELECT p.keyword, related, CAST(together AS BIGINT) AS together, together / x.n AS share,
  together / x.n / (y.n / (SELECT count(*) FROM (SELECT DISTINCT cookie, date FROM baskets))) AS lift
FROM pairs p JOIN n x ON x.keyword = p.keyword JOIN n y ON y.keyword = related
