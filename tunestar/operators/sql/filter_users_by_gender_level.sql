SELECT * FROM users WHERE gender = 'F' AND level = 'paid'
