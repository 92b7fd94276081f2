-- The features of the users with a purchase.
FROM $customer_features WHERE frequency > 0
