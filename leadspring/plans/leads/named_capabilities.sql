-- The capabilities that get their own columns, each with its column prefix.
SELECT * FROM (VALUES
    ('edit', 'edit'), ('imageToVideo', 'i2v'), ('outpaint', 'outpaint'), ('generate', 'generate'),
    ('removeObject', 'removeobj'), ('removeBackground', 'removebg'), ('upscale', 'upscale'),
    ('textToVideo', 't2v'), ('vectorize', 'vectorize')
) AS named(capability, prefix)
