-- uses: north_power_forwards
WITH snaps(snapshot, t) AS (VALUES ('current', DATE '2023-02-07'), ('current_1', DATE '2023-02-03'),
                                   ('current_2', DATE '2023-01-24'))
SELECT s.snapshot, p.trade_date, p.strip, p.settlement_price
FROM north_power_forwards p JOIN snaps s ON p.trade_date = s.t
WHERE p.contract = 'END' AND p.strip BETWEEN DATE '2023-02-07' AND DATE '2023-03-07'
