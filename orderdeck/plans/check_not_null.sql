SELECT * FROM (UNPIVOT (
    SELECT count(*) FILTER (WHERE OrderId IS NULL) AS OrderId,
           count(*) FILTER (WHERE CustomerId IS NULL) AS CustomerId,
           count(*) FILTER (WHERE ProductCardId IS NULL) AS ProductCardId,
           count(*) FILTER (WHERE ShippingMode IS NULL) AS ShippingMode,
           count(*) FILTER (WHERE Market IS NULL) AS Market,
           count(*) FILTER (WHERE OrderRegion IS NULL) AS OrderRegion,
           count(*) FILTER (WHERE OrderCountry IS NULL) AS OrderCountry,
           count(*) FILTER (WHERE OrderState IS NULL) AS OrderState,
           count(*) FILTER (WHERE OrderCity IS NULL) AS OrderCity,
           count(*) FILTER (WHERE OrderDateKey IS NULL) AS OrderDateKey,
           count(*) FILTER (WHERE ShipDateKey IS NULL) AS ShipDateKey
    FROM prepared) ON COLUMNS(*) INTO NAME ColumnName VALUE NullCount)
