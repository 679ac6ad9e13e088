SELECT * FROM card_interest
WHERE captured_on = (SELECT max(captured_on) FROM card_interest)
