SELECT g.*, c.country_code, c.region FROM gold g LEFT JOIN countries c ON g.country = c.country
