-- The payments of the latest dump.
SELECT * EXCLUDE (dump_day) FROM clean_payment_docs WHERE dump_day = (SELECT max(dump_day) FROM payment_docs)
