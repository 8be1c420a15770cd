SELECT p_brand, p_name FROM part WHERE p_brand IS NOT NULL AND p_name IS NOT NULL
EXCEPT
SELECT p_brand, p_name FROM part WHERE p_type = 'STANDARD'
