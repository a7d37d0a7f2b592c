SELECT count(*) AS items_before, true AS existed_before, false AS exists_after FROM schedule_store
