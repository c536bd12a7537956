-- The correlation across regions between mean price and each indicator.
SELECT rok, offer_type, ukazatel, count(*) AS n_regions,
    if(n_regions >= 3 AND count(DISTINCT mean_ppm) > 1 AND count(DISTINCT figure) > 1,
        corr(mean_ppm, figure), NULL) AS correlation
FROM regional_means
JOIN figures USING (kraj, rok)
GROUP BY rok, offer_type, ukazatel
