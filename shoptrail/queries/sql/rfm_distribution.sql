SELECT rfm_segment, count(*) AS cnt FROM $rfm_segments GROUP BY ALL
