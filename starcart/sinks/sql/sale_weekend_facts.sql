SELECT * FROM mart_fact_order WHERE order_date BETWEEN DATE '2024-11-28' AND DATE '2024-12-02'
