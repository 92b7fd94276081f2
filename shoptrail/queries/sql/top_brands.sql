SELECT (row_number() OVER (ORDER BY revenue DESC, brand))::INT AS rank, *
FROM (SELECT brand, round(sum(paid))::DOUBLE AS revenue FROM $paid_events GROUP BY ALL)
WHERE brand <> 'Unknown'
QUALIFY rank <= 10
