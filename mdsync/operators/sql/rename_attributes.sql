SELECT name, CASE attribute WHEN 'color' THEN 'SubCategoria' WHEN 'type' THEN 'Categoria' ELSE attribute END AS attribute
FROM item_child WHERE parentfield = 'item_attributes'
