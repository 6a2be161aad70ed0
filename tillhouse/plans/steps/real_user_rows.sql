SELECT * FROM real_users
