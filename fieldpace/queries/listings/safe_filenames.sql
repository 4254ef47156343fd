SELECT listing_id, page_no, link_pos, url, title, file_name FROM {report_links}
