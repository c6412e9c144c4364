SELECT OrderItemId, extracted_at, extract_file, Reason FROM prepared WHERE Reason IS NOT NULL
