-- Each ticker's 14 newest history rows: issue-time text descending (nulls last), then row key descending.
SELECT rowkey, ticker, timeissued, price, rank FROM (
    SELECT rowkey, PRICE_INFO.ticker AS ticker, PRICE_INFO.timeissued AS timeissued, PRICE_INFO.price AS price,
           CAST(row_number() OVER (PARTITION BY PRICE_INFO.ticker
                                   ORDER BY PRICE_INFO.timeissued DESC NULLS LAST, rowkey DESC) AS INTEGER) AS rank
    FROM price_history WHERE PRICE_INFO.ticker IS NOT NULL
) WHERE rank <= 14
