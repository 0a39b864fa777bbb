"""Handwritten test snippets in formats that differ from the tagger's training data.

All credentials are fake. In SECRET_SNIPPETS, @@ is the placeholder for the credential.
"""

SECRET_SNIPPETS = [
    (
        "export STORAGE_ACCESS=@@\nexport REGION=north-1",
        "q7Vt2LmZx9Rb4/Kc8WnYd3Hs+Pj6FgA1uEo5TiXw",
    ),
    (
        "curl -H 'X-Service-Key: @@' https://example.org/v2/items",
        "8kQ2vNw7ZrT4bYx1LmC9sHd6",
    ),
    ('client = Client("@@", retries=3)', "mk_prod_Zx81LqP0vB7nTe52RaWy9Kd4"),
    ("git clone https://deploy:@@@example.org/shop.git", "hT6yB2nQ9wXc4LmV7rKz"),
    (
        "DefaultEndpoint=north;AccountKey=@@;Suffix=example.net",
        "Vb3k9Qz1Lw8XrT5yNc2HdM7sPa4JfG6u==",
    ),
    ("machine files.example.org login anna password @@", "Gr8!walrusKite"),
    ("Cookie: sid=@@; Path=/; HttpOnly", "Yp4Rk8Wz2Nq6Tb1Xv9Lc3Hd7Mj5Fs0Ga"),
    ("GET /maps?zoom=4&key=@@&format=png", "Bq7zLx2Vn9Kc4Rt8Wm1Yd6Hs3Pj5Fg0Ae"),
    ("define('DB_PASSWORD', '@@');", "n4Kp#82vLq"),
    ("smtp:\n  user: mailer\n  password: @@\n  port: 587", "Lantern4471"),
    ("CREATE USER report WITH PASSWORD '@@';", "x9Tq2!mWz4"),
    (
        "Hi Sam, use @@ for the staging box until Friday.",
        "tok-5Hn8Qw2Zx7Lb4Vc9Km1Rt6Yd",
    ),
    (
        "Das Kennwort steht im Wiki, der Schlüssel lautet @@ und gilt bis Mai.",
        "R8m2Kx7Qv4Zn9Lb1Wt6Yc3Hd",
    ),
    (
        '{"kind":"service","signing_secret":"@@","active":true}',
        "c3Vw9Lq2Zx8Kb5Nt1Ry7Hd4Mj6Pf",
    ),
    ("headers = {'Authorization': 'Basic @@'}", "bWFkZTp1cDRUZXN0czkxN3h6"),
    ("docker login -u builder --password @@ registry.example.org", "Pelican$7731"),
    ("spring.datasource.password=@@", "w2Zr8kLp5Qx"),
    ("https://hooks.example.org/services/@@", "Xk4Lq9Zt2Wb7Nc1Rv8Ym3Hd6"),
    ("const apiSecret = `@@`;", "f9Kx2Lq7Zv4Wn8Rb1Tc6Ym3Hd5Pj"),
    ("jdbc:mysql://db.example.org/shop?user=app&password=@@", "Otter9042"),
]

BENIGN_SNIPPETS = [
    "Traceback (most recent call last): ValueError in parse_header_line at reader.py:214",
    "class AbstractConnectionPoolFactory extends DefaultResourceManager {}",
    "Order 7f3e2a10-4b5c-4d6e-8f90-1a2b3c4d5e6f left the depot on 2024-03-18T09:41:07Z.",
    "Forgot your password? Choose a new one of twelve letters or more.",
    "password = os.environ['DB_PASSWORD']",
    "The token is sent with every request, and the secret never leaves the server.",
    "Install libexample-2.14.1-x86_64.tar.gz into /usr/local/share/applications.",
    "ISBN 978-3-16-148410-0, pages 114-129, doi:10.1000/182",
    "body { color: #3fa9f5; font-family: Helvetica, sans-serif; }",
    "Fixed in 4be91c2; see https://example.org/issues/20481 for the details.",
    "Die Donaudampfschifffahrtsgesellschaft fährt seit 1829.",
    "inet 192.0.2.17 netmask 255.255.255.0 ether 00:00:5e:00:53:af",
    "api_key: YOUR_API_KEY_HERE",
    "SELECT customer_id, SUM(amount_due) FROM open_invoices_2023 GROUP BY 1;",
    "Mozilla/5.0 (X11; Linux x86_64) ExampleKit/537.36",
    "IMG_20230714_183055.jpg was taken at 48.8584 N, 2.2945 E.",
    "The key to the cellar is under the second flowerpot.",
    "timeout: 30s\nretries: 5\nlog_level: warning",
    "document.getElementById('submitButton2').addEventListener('click', onSubmit);",
    "Flight XY4821 leaves from gate B17 at 14:05.",
]
