"""Marketing attribution on Apache Spark: compute attributed revenue from visits, ad spend and payments."""
