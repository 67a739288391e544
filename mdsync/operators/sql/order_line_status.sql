SELECT o.name, o.confirm_status, s.title AS status_title, s.detail AS status_color
FROM order_line o LEFT JOIN (SELECT DISTINCT name, title, detail FROM master_row WHERE doctype = 'confirm_status') s
  ON s.name = o.confirm_status
