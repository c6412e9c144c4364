SELECT f.OrderItemId, f.OrderId,
       CAST(strptime(CAST(f.OrderDateKey AS VARCHAR), '%Y%m%d') AS DATE) AS OrderDate,
       CAST(strptime(CAST(f.ShipDateKey AS VARCHAR), '%Y%m%d') AS DATE) AS ShipDate,
       f.CustomerId, c.CustomerFname, c.CustomerLname, c.CustomerSegment, f.ProductCardId, p.ProductName,
       p.CategoryName, p.DepartmentName, r.Market, r.OrderRegion, r.OrderCountry, r.OrderState, r.OrderCity,
       s.ShippingMode, f.OrderStatus, f.DeliveryStatus, f.IsLateDelivery, f.OrderItemQuantity, f.Sales,
       f.OrderProfitPerOrder
FROM fact f JOIN dim_customer c USING (CustomerId) JOIN dim_product p USING (ProductCardId)
JOIN dim_region r USING (RegionKey) JOIN dim_shipping s USING (ShippingModeKey)
