"""A small labelled table for the main-text classifier.

The pages are made up. Each block of text starts with its label: ``+`` for the
article, ``-`` for everything around it.
"""

PAGES = (
    """<body><nav><ul><li><a href=/>-Home</a><li><a href=/n>-News</a><li><a href=/s>-Sport today</a></ul></nav>
    <div class="ad">-Buy two tickets for the evening show and pay for one.</div>
    <article><h1>+River path opens</h1><p>+The path along the river is open again after a winter of repairs, the town said.
    <p>+Walkers came early.<p>+It is seven miles long and has <a href=/m>a new map</a> at each of its gates.<p>+Yes.</article>
    <footer>-Copyright of the town paper, all rights reserved, printed weekly</footer>""",
    """<header><h2>-The Weekly Lamp</h2><p>-A paper for people who read at night and sleep late</header>
    <main><header><h1>+A lamp for every street</h1></header><p>+Forty lamps were put up in one week.<p>+They are dim, but they last.
    <aside>-Read more about lamps, wires and the people who look after them</aside><p>+More will follow in spring, when the ground is soft.</main>
    <section class="comments"><h3>-Comments</h3><p>-I have lived here for thirty years and never seen so much light, well done.<p>-Agreed!</section>""",
    """<div id="top-menu"><a href=/>-Start</a></div><div class="content"><h1>+How bread rises</h1>
    <p>+Yeast eats sugar and breathes out gas, which the dough holds in many small bubbles until it is baked.
    <p>+Warm rooms speed this up, while a cold one gives the bread more time to gain its taste.</div>
    <div><a href=/1>-Ten quick soups</a></div><div><a href=/2>-Cakes without eggs</a></div>
    <form><p>-Sign up for our letter and get a recipe each week</form>""",
    """<table><tr><td><a href=a>-Archive</a><td><a href=b>-Links and friends</a></table>
    <div>+My old boat leaked for years before I found the nail that had gone through its side, just under the seat.</div>
    <div>+I took it out, filled the hole with tar, and have been dry since then, apart from the rain of course.</div>
    <div><a href=c>-Next page</a></div><div>-Hits: 12</div>""",
    """<div>-Menu</div><div><a href=x>-Shop</a></div><div><a href=y>-Basket</a></div>
    <h1>+The chair</h1><div>+This chair was made by hand from one piece of ash, and it carries the marks of the tools that cut it.</div>
    <div>+Sit on it once and you will see why it took the maker most of a summer to get its back right.</div>
    <div>-Share</div><div><a href=z>-Other chairs</a></div>""",
    """<div class="cookie-notice">-We keep small files on your computer to remember you and to count our readers.</div>
    <article><h1>+Bees</h1><p>+Bees dance to show the way.<ul><li>+A round dance means near.<li>+A long one means far.</ul>
    <ul class="related"><li><a href=1>-Wasps</a><li><a href=2>-Ants at home</a></ul><p>+That is all.</article>
    <div role="complementary">-Visit our shop for honey, candles and a warm welcome all year round.</div>""",
    """<nav><p>-On these pages you will find the trains, the buses, the ferries and the night taxis of our county, sorted by name.</nav>
    <article><p>+The night train is back.</article>
    <div class="comments"><p>-My father drove this train for eleven years, and he would have been so proud to see it run through the valley again.
    <p>-I would rather have had a better bus, since the train stops far from my village and leaves before I have finished work.</div>
    <aside>-If you like trains, you may also like our long story about the men who dug the tunnel by hand in the coldest winter on record.</aside>
    <footer>-All texts on these pages belong to their writers, who were paid for them, and may not be copied in any form before they have said yes.</footer>""",
    """<div class="ad">-Cheap shoes here.</div><article><p>+The old school on the hill will be a library from next year on, with rooms for the choir and a small stage.
    <p>+Children may borrow ten books at once and keep them for as long as they need, if nobody else has asked for one.</article>
    <div class="sidebar"><p>-Weather: rain.<p>-Write to us if you have seen something in your street that the whole town should know about before the week is over.</div>
    <div class="share"><p>-Tell a friend<p>-We are a small paper, and each reader who passes on a story helps us to pay for the next one, so thank you very much.</div>""",
)
