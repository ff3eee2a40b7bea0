SELECT * FROM ft_posting_f
