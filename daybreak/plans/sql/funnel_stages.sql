SELECT *
FROM (
    VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'purchase')
) AS stages(stage_no, stage)
