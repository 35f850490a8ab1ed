${fact_rows}
