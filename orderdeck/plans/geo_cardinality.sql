SELECT count(DISTINCT lower(strip_accents(Market))) AS Markets,
       count(DISTINCT lower(strip_accents(OrderRegion))) AS Regions,
       count(DISTINCT lower(strip_accents(OrderCountry))) AS Countries,
       count(DISTINCT lower(strip_accents(OrderState))) AS States,
       count(DISTINCT lower(strip_accents(OrderCity))) AS Cities
FROM order_lines
