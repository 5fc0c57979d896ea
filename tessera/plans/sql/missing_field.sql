SELECT id, file.path AS path FROM scene_docs WHERE misc.platform.Mission IS NULL
