-- Segment model preset_2011: the first rule that holds gives the segment.
SELECT v.*,
  CAST(CASE
    WHEN coalesce((frequency > CAST('10.0' AS DOUBLE) AND frequency <= CAST('114.0' AS DOUBLE)), FALSE) THEN 9
    WHEN (coalesce((year(dt_first_Invoice) >= CAST('2010.0' AS DOUBLE) AND year(dt_first_Invoice) <= CAST('2010.0' AS DOUBLE)), FALSE) OR year(dt_first_Invoice) IS NULL) AND (coalesce((frequency >= CAST('1.0' AS DOUBLE) AND frequency <= CAST('6.0' AS DOUBLE)), FALSE) OR frequency IS NULL) AND (coalesce((dayofyear(dt_last_Invoice) >= CAST('4.0' AS DOUBLE) AND dayofyear(dt_last_Invoice) <= CAST('340.0' AS DOUBLE)), FALSE) OR dayofyear(dt_last_Invoice) IS NULL) THEN 1
    WHEN coalesce((frequency >= CAST('7.0' AS DOUBLE) AND frequency <= CAST('13.0' AS DOUBLE)), FALSE) THEN 3
    WHEN coalesce((recency_dt >= CAST('0.0' AS DOUBLE) AND recency_dt <= CAST('4.0' AS DOUBLE)), FALSE) THEN 10
    WHEN coalesce((CLV_SQL > CAST('902.45' AS DOUBLE) AND CLV_SQL <= CAST('7497.29' AS DOUBLE)), FALSE) THEN 6
    WHEN coalesce((CLV_SQL > CAST('385.02' AS DOUBLE) AND CLV_SQL <= CAST('902.45' AS DOUBLE)), FALSE) AND (coalesce((frequency >= CAST('1.0' AS DOUBLE) AND frequency <= CAST('6.0' AS DOUBLE)), FALSE) OR frequency IS NULL) THEN 2
    WHEN (coalesce((CLV_SQL >= CAST('-23.86' AS DOUBLE) AND CLV_SQL <= CAST('270.6' AS DOUBLE)) OR (CLV_SQL > CAST('287.97' AS DOUBLE) AND CLV_SQL <= CAST('307.51' AS DOUBLE)), FALSE) OR CLV_SQL IS NULL) AND (coalesce((dayofmonth(dt_first_Invoice) >= CAST('8.0' AS DOUBLE) AND dayofmonth(dt_first_Invoice) <= CAST('8.0' AS DOUBLE)) OR (dayofmonth(dt_first_Invoice) >= CAST('10.0' AS DOUBLE) AND dayofmonth(dt_first_Invoice) <= CAST('16.0' AS DOUBLE)) OR (dayofmonth(dt_first_Invoice) >= CAST('19.0' AS DOUBLE) AND dayofmonth(dt_first_Invoice) <= CAST('31.0' AS DOUBLE)), FALSE) OR dayofmonth(dt_first_Invoice) IS NULL) AND coalesce((dayofyear(dt_first_Invoice) > CAST('13.0' AS DOUBLE) AND dayofyear(dt_first_Invoice) <= CAST('67.0' AS DOUBLE)) OR (dayofyear(dt_first_Invoice) > CAST('97.0' AS DOUBLE) AND dayofyear(dt_first_Invoice) <= CAST('161.0' AS DOUBLE)) OR (dayofyear(dt_first_Invoice) > CAST('331.0' AS DOUBLE) AND dayofyear(dt_first_Invoice) <= CAST('337.0' AS DOUBLE)), FALSE) AND (coalesce((month(dt_last_Invoice) >= CAST('2.0' AS DOUBLE) AND month(dt_last_Invoice) <= CAST('2.0' AS DOUBLE)) OR (month(dt_last_Invoice) >= CAST('5.0' AS DOUBLE) AND month(dt_last_Invoice) <= CAST('9.0' AS DOUBLE)) OR (month(dt_last_Invoice) >= CAST('11.0' AS DOUBLE) AND month(dt_last_Invoice) <= CAST('11.0' AS DOUBLE)), FALSE) OR month(dt_last_Invoice) IS NULL) AND (coalesce((recency_dt >= CAST('10.0' AS DOUBLE) AND recency_dt <= CAST('12.0' AS DOUBLE)) OR (recency_dt > CAST('64.0' AS DOUBLE) AND recency_dt <= CAST('325.0' AS DOUBLE)), FALSE) OR recency_dt IS NULL) THEN 8
    WHEN coalesce((avg_revenue >= CAST('1.0' AS DOUBLE) AND avg_revenue <= CAST('21.87' AS DOUBLE)), FALSE) AND (coalesce((dayofmonth(dt_first_Invoice) >= CAST('9.0' AS DOUBLE) AND dayofmonth(dt_first_Invoice) <= CAST('16.0' AS DOUBLE)) OR (dayofmonth(dt_first_Invoice) >= CAST('19.0' AS DOUBLE) AND dayofmonth(dt_first_Invoice) <= CAST('31.0' AS DOUBLE)), FALSE) OR dayofmonth(dt_first_Invoice) IS NULL) AND coalesce((frequency >= CAST('1.0' AS DOUBLE) AND frequency <= CAST('2.0' AS DOUBLE)), FALSE) AND coalesce((month(dt_last_Invoice) >= CAST('3.0' AS DOUBLE) AND month(dt_last_Invoice) <= CAST('9.0' AS DOUBLE)), FALSE) THEN 7
    WHEN (coalesce((frequency >= CAST('1.0' AS DOUBLE) AND frequency <= CAST('6.0' AS DOUBLE)), FALSE) OR frequency IS NULL) AND coalesce((dayofyear(dt_last_Invoice) > CAST('308.0' AS DOUBLE) AND dayofyear(dt_last_Invoice) <= CAST('357.0' AS DOUBLE)), FALSE) AND coalesce((recency_dt >= CAST('3.0' AS DOUBLE) AND recency_dt <= CAST('25.0' AS DOUBLE)) OR (recency_dt > CAST('31.0' AS DOUBLE) AND recency_dt <= CAST('36.0' AS DOUBLE)) OR (recency_dt > CAST('325.0' AS DOUBLE) AND recency_dt <= CAST('374.0' AS DOUBLE)), FALSE) THEN 5
    WHEN (coalesce((CLV_SQL >= CAST('-23.86' AS DOUBLE) AND CLV_SQL <= CAST('385.02' AS DOUBLE)), FALSE) OR CLV_SQL IS NULL) AND coalesce((year(dt_first_Invoice) >= CAST('2011.0' AS DOUBLE) AND year(dt_first_Invoice) <= CAST('2011.0' AS DOUBLE)), FALSE) AND (coalesce((dayofyear(dt_last_Invoice) >= CAST('4.0' AS DOUBLE) AND dayofyear(dt_last_Invoice) <= CAST('319.0' AS DOUBLE)), FALSE) OR dayofyear(dt_last_Invoice) IS NULL) THEN 4
    WHEN TRUE THEN 11
  END AS INT) AS kc_monetary_value
FROM `valued_customers` AS v
