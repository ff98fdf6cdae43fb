-- The correlation of the columns x and y, which are null on the same rows.
CASE WHEN min(x) < max(x) AND min(y) < max(y)
     THEN if(abs(corr(y, x)) <= 1e-12, 0, greatest(-1, least(1, corr(y, x)))) END
