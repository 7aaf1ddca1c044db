SELECT level, count(*) AS n FROM tag_catalog GROUP BY level
