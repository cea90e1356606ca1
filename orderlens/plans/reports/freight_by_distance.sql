-- Freight per 100 km band of great-circle distance between seller and customer.
WITH positions AS (
    SELECT geolocation_zip_code_prefix AS zip,
           radians(median(geolocation_lat)) AS lat, radians(median(geolocation_lng)) AS lng
    FROM geolocation
    WHERE NOT isnan(geolocation_lat + geolocation_lng)
    GROUP BY zip
),
shipped AS (
    SELECT freight_value,
           sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2 AS h
    FROM ${fact_orders}
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN positions a ON a.zip = seller_zip_code_prefix
    LEFT JOIN positions b ON b.zip = customer_zip_code_prefix
)
SELECT (floor(2 * 6371 * atan2(sqrt(h), sqrt(abs(1 - h))) / 100) * 100)::INT AS band_km,
       count(*) AS item_count, avg(freight_value) AS avg_freight, median(freight_value) AS median_freight
FROM shipped
GROUP BY band_km
