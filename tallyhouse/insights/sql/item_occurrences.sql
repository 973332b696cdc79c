-- One row for each occurrence of an item in an expense.
SELECT paid_by, price, basket, unnest(basket) AS item, generate_subscripts(basket, 1) AS place
FROM ${silver_entries} JOIN ${baskets} USING (items)
