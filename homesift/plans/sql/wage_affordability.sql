-- Regional mean prices in that year's monthly wages.
SELECT regional_means.*, figure AS wage, if(figure > 0, mean_ppm / figure, NULL) AS wages_per_m2
FROM regional_means
LEFT JOIN (FROM figures WHERE ukazatel = 'wage') USING (kraj, rok)
