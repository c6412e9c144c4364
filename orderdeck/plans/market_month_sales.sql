SELECT r.Market, strftime(strptime(CAST(f.OrderDateKey AS VARCHAR), '%Y%m%d'), '%Y-%m') AS YearMonth,
       CAST(sum(f.Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(sum(f.OrderProfitPerOrder) AS DECIMAL(22,2)) AS TotalProfit,
       count(DISTINCT f.OrderId) AS OrderCount
FROM fact f JOIN dim_region r USING (RegionKey)
GROUP BY 1, 2
