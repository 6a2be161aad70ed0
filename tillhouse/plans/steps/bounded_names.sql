SELECT row_index, first_name, last_name FROM real_users
