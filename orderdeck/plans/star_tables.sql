-- The star of order_lines in plain SQL (DuckDB dialect): latest line
-- versions, parsed dates, reject reasons, spelling classes, dimensions and
-- the fact. Query files append their own CTEs and a final SELECT.
WITH latest AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY OrderItemId ORDER BY extracted_at DESC NULLS LAST) = 1
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(OrderDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
             THEN try_strptime(OrderDate, '%m/%d/%Y %H:%M') END AS OrderTs,
        CASE WHEN regexp_full_match(ShippingDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
             THEN try_strptime(ShippingDate, '%m/%d/%Y %H:%M') END AS ShipTs
    FROM latest
),
keyed AS (
    SELECT *,
        CAST(strftime(OrderTs, '%Y%m%d') AS INTEGER) AS OrderDateKey,
        CAST(strftime(ShipTs, '%Y%m%d') AS INTEGER) AS ShipDateKey
    FROM parsed
),
prepared AS (
    SELECT *,
        CASE WHEN CustomerId IS NULL THEN 'customer'
             WHEN ProductCardId IS NULL THEN 'product'
             WHEN ShippingMode IS NULL THEN 'mode'
             WHEN Market IS NULL OR OrderRegion IS NULL OR OrderCountry IS NULL
                  OR OrderState IS NULL OR OrderCity IS NULL THEN 'geography'
             WHEN OrderDateKey IS NULL THEN 'order_date'
             WHEN ShipDateKey IS NULL THEN 'ship_date'
             WHEN OrderDateKey NOT BETWEEN 20150101 AND 20180228
                  OR ShipDateKey NOT BETWEEN 20150101 AND 20180228 THEN 'calendar'
             WHEN OrderId IS NULL THEN 'order'
        END AS Reason
    FROM keyed
),
spellings AS (
    SELECT ColumnName, Spelling, min(OrderItemId) AS FirstId, count(*) AS Lines,
           lower(strip_accents(Spelling)) AS Fold
    FROM (UNPIVOT (SELECT OrderItemId, Market, OrderRegion, OrderCountry, OrderState, OrderCity,
                          ShippingMode, DeliveryStatus, CategoryName, DepartmentName FROM prepared)
          ON Market, OrderRegion, OrderCountry, OrderState, OrderCity, ShippingMode,
             DeliveryStatus, CategoryName, DepartmentName
          INTO NAME ColumnName VALUE Spelling)
    GROUP BY ColumnName, Spelling
),
classes AS (
    SELECT ColumnName, Fold, arg_min(Spelling, FirstId) AS Canonical,
           count(*) AS Variants, sum(Lines) AS ClassLines
    FROM spellings GROUP BY ColumnName, Fold
),
spelling_map AS (
    SELECT s.ColumnName, s.Spelling, s.Fold, c.Canonical
    FROM spellings s JOIN classes c USING (ColumnName, Fold)
),
geo_tuples AS (
    SELECT DISTINCT Market, OrderRegion, OrderCountry, OrderState, OrderCity FROM prepared
),
geo_folded AS (
    SELECT t.*,
        m1.Fold AS f1, m1.Canonical AS c1, m2.Fold AS f2, m2.Canonical AS c2,
        m3.Fold AS f3, m3.Canonical AS c3, m4.Fold AS f4, m4.Canonical AS c4,
        m5.Fold AS f5, m5.Canonical AS c5
    FROM geo_tuples t
    LEFT JOIN spelling_map m1 ON m1.ColumnName = 'Market' AND m1.Spelling = t.Market
    LEFT JOIN spelling_map m2 ON m2.ColumnName = 'OrderRegion' AND m2.Spelling = t.OrderRegion
    LEFT JOIN spelling_map m3 ON m3.ColumnName = 'OrderCountry' AND m3.Spelling = t.OrderCountry
    LEFT JOIN spelling_map m4 ON m4.ColumnName = 'OrderState' AND m4.Spelling = t.OrderState
    LEFT JOIN spelling_map m5 ON m5.ColumnName = 'OrderCity' AND m5.Spelling = t.OrderCity
),
region_members AS (
    SELECT CAST(row_number() OVER (ORDER BY f1 NULLS FIRST, f2 NULLS FIRST, f3 NULLS FIRST,
                                            f4 NULLS FIRST, f5 NULLS FIRST) AS INTEGER) AS RegionKey,
           f1, f2, f3, f4, f5, c1, c2, c3, c4, c5
    FROM (SELECT DISTINCT f1, f2, f3, f4, f5, c1, c2, c3, c4, c5 FROM geo_folded)
),
dim_region AS (
    SELECT RegionKey, c1 AS Market, c2 AS OrderRegion, c3 AS OrderCountry, c4 AS OrderState,
           c5 AS OrderCity
    FROM region_members
),
region_lookup AS (
    SELECT g.Market, g.OrderRegion, g.OrderCountry, g.OrderState, g.OrderCity, m.RegionKey
    FROM geo_folded g JOIN region_members m
      ON g.f1 IS NOT DISTINCT FROM m.f1 AND g.f2 IS NOT DISTINCT FROM m.f2
     AND g.f3 IS NOT DISTINCT FROM m.f3 AND g.f4 IS NOT DISTINCT FROM m.f4
     AND g.f5 IS NOT DISTINCT FROM m.f5
),
mode_members AS (
    SELECT CAST(row_number() OVER (ORDER BY Fold) AS INTEGER) AS ShippingModeKey, Fold, Canonical
    FROM (SELECT DISTINCT Fold, Canonical FROM spelling_map WHERE ColumnName = 'ShippingMode')
),
dim_shipping AS (
    SELECT ShippingModeKey, Canonical AS ShippingMode FROM mode_members
),
mode_lookup AS (
    SELECT s.Spelling AS ShippingMode, m.ShippingModeKey
    FROM spelling_map s JOIN mode_members m USING (Fold)
    WHERE s.ColumnName = 'ShippingMode'
),
dim_customer AS (
    SELECT CustomerId, CustomerFname, CustomerLname, CustomerSegment, CustomerCity,
           CustomerState, CustomerCountry, CustomerZipcode
    FROM prepared WHERE CustomerId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY OrderItemId) = 1
),
dim_product AS (
    SELECT ProductCardId, ProductName, ProductPrice, ProductStatus, CategoryId, CategoryName,
           DepartmentId, DepartmentName
    FROM prepared WHERE ProductCardId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ProductCardId ORDER BY OrderItemId) = 1
),
fact AS (
    SELECT p.OrderItemId, p.OrderId, p.OrderDateKey, p.ShipDateKey, p.CustomerId,
           p.ProductCardId, r.RegionKey, m.ShippingModeKey, p.OrderStatus,
           p.Type AS PaymentType, p.DaysForShippingReal, p.DaysForShipmentScheduled,
           p.DaysForShippingReal AS DeliveryDays, p.LateDeliveryRisk AS IsLateDelivery,
           p.DeliveryStatus, p.Sales, p.OrderItemTotal, p.OrderProfitPerOrder,
           p.OrderItemProfitRatio, p.OrderItemDiscount, p.OrderItemDiscountRate,
           p.OrderItemQuantity, p.OrderItemProductPrice, p.SalesPerCustomer
    FROM prepared p
    JOIN region_lookup r USING (Market, OrderRegion, OrderCountry, OrderState, OrderCity)
    JOIN mode_lookup m USING (ShippingMode)
    WHERE p.Reason IS NULL
),
monthly AS (
    SELECT strftime(strptime(CAST(OrderDateKey AS VARCHAR), '%Y%m%d'), '%Y-%m') AS YearMonth,
           sum(Sales) AS TotalSales, sum(OrderProfitPerOrder) AS TotalProfit,
           count(DISTINCT OrderId) AS OrderCount
    FROM fact GROUP BY 1
)
