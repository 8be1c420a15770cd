SELECT * FROM takes WHERE grade IS NULL OR sec_year IS NULL OR grade >= 5 OR sec_year >= 2020
