SELECT other.p_name, count(DISTINCT (p_type, p_size)) AS n_shared
FROM part given JOIN part other USING (p_type, p_size)
WHERE given.p_name = 'blue ring' AND other.p_name IS NOT NULL
GROUP BY other.p_name
