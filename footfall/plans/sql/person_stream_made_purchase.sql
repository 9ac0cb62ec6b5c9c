-- uses: shop_streams_by_device
SELECT * FROM shop_streams_by_device WHERE activity = 'made_purchase'
