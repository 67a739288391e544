SELECT c.name, c.parent, substr(sha1(lower(m.item_group || c.value)), 16, 25) AS code_id
FROM item_child c JOIN item_master m ON m.name = c.parent
WHERE c.parentfield = 'item_attributes'
