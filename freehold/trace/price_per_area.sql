SELECT sale_price_local, size_sqm, count(*) AS staged_rows,
       coalesce(sign(price) * ((200 * abs(price) + area) // (2 * area)) / 100, 0)::DOUBLE AS result
FROM (SELECT *,
             (sale_price_local::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT AS price,
             (size_sqm::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT AS area
      FROM $join_listings)
GROUP BY ALL
