SELECT * FROM city_list
