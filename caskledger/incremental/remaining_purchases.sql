-- The purchase lines that stay when the loads of October are withdrawn.
SELECT * FROM purchases WHERE load_date NOT BETWEEN '2016-10-01' AND '2016-10-31'
