-- Deals with the rate in force on their day.
SELECT deal.*, effective_date, rate_to_usd, sale_price_local / rate_to_usd AS sale_price_usd
FROM $valid_deals AS deal
ASOF LEFT JOIN $dollar_rates AS rate
  ON rate.currency_code = upper(deal.currency_code) AND transaction_date >= effective_date
