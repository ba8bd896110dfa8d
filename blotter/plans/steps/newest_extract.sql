SELECT * FROM district_crimes_2014
