SELECT stock_code, description, sold, returned,
       round(CAST(returned AS DOUBLE) * 100 / CAST(sold + returned AS DOUBLE), 2) AS return_rate
FROM (SELECT stock_code, description,
             CAST(coalesce(sum(quantity) FILTER (WHERE NOT is_return), 0) AS BIGINT) AS sold,
             CAST(coalesce(sum(abs(quantity)) FILTER (WHERE is_return), 0) AS BIGINT) AS returned
      FROM gold GROUP BY stock_code, description)
WHERE sold > 10 ORDER BY return_rate DESC, stock_code, description LIMIT 15
