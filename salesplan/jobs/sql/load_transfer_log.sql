SELECT * FROM transfers
