-- The regularised incomplete beta function of the columns x, a and b, by its power series.
CASE WHEN x <= 0 THEN 0 WHEN x >= 1 THEN 1
     WHEN x < 0.9 THEN list_sum([
         exp(lgamma(a + b + k) - lgamma(a + 1 + k) - lgamma(b) + (a + k) * ln(x) + b * ln(1 - x))
         FOR k IN range(600)])
     WHEN x >= 0.9 THEN 1 - list_sum([
         exp(lgamma(a + b + k) - lgamma(b + 1 + k) - lgamma(a) + (b + k) * ln(1 - x) + a * ln(x))
         FOR k IN range(600)]) END
