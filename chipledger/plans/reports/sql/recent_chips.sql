-- Chips dated within the last ten days, or later.
SELECT code, implanted_on, site FROM chips WHERE implanted_on >= DATE '2024-08-21'
