-- The asset feed as published: every row and column unchanged (when its key rule, if any, passes).
SELECT * FROM asset
