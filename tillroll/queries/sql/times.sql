-- uses: parse_receipt_times
SELECT DISTINCT time_text, parsed_at FROM parse_receipt_times
