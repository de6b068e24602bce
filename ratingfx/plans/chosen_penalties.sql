-- Per tuning curve: the grid value with the lowest non-null error, the smallest
-- value winning ties within a relative 1e-12.
WITH low AS (
  SELECT sweep, min(rmse) AS m FROM tuning_curves WHERE rmse IS NOT NULL AND NOT isnan(rmse) GROUP BY sweep
), best AS (
  SELECT c.sweep, arg_min(c.lam, c.lam) AS lam, arg_min(c.rmse, c.lam) AS rmse
  FROM tuning_curves c JOIN low l ON c.sweep = l.sweep
  WHERE c.rmse <= l.m + abs(l.m) * 1e-12
  GROUP BY c.sweep
)
SELECT s.sweep, b.lam, b.rmse
FROM (SELECT DISTINCT sweep FROM tuning_curves) s LEFT JOIN best b ON s.sweep = b.sweep
