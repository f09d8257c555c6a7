SELECT *, nullif(contract[2:3], '') AS region FROM un_data
