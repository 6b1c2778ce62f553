-- uses: monthly_price_means
SELECT a.settlement_point, a.month_end, a.value,
       (SELECT CASE WHEN count(b.value) = 5 THEN avg(b.value) END FROM monthly_price_means b
        WHERE b.market_type = 'DAM' AND b.settlement_point = a.settlement_point
          AND month(b.month_end) = month(a.month_end)
          AND year(b.month_end) BETWEEN year(a.month_end) - 4 AND year(a.month_end)) AS norm5yr
FROM monthly_price_means a WHERE a.market_type = 'DAM'
