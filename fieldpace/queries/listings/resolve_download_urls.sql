SELECT listing_id, page_no, link_pos, href, url, year FROM {report_links}
