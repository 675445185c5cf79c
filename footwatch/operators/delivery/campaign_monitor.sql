SELECT * FROM monitor
